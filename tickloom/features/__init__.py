"""Price indicators and macro features, implemented as DataFrame transformations."""
