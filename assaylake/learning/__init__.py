"""Missing-value imputation, fraud detection, anomaly detection and quality rule suggestion."""
