"""Models trained on the readings: forecasting, clustering, imputation and anomaly detection."""
