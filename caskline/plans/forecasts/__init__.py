"""Weekly time series, and revenue and unit forecasts."""
