"""Models trained on the features: forecasting, segmentation, regime detection and anomaly scoring."""
