"""Models for load volume forecasting, filer segmentation, amendment risk and anomaly detection."""
