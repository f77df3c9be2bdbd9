"""Next-month demand forecasting per size and design: time series, models and ranking quality."""
