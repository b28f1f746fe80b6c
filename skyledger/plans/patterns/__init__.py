"""Pattern analysis of daily weather: clustering, similarity search, PCA and anomaly detection."""
