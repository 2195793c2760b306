"""Models for imputation, anomaly detection, clustering, layout inference and synthetic record generation."""
