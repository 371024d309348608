"""MLlib models for access governance: recommendations, risk scoring, peer grouping and outlier detection."""
