"""Models for imputing missing registry values and for forecasting. Each is trained and applied in a single job."""
