"""Daily maximum temperature (tmax) model: feature engineering, training, evaluation and forecasting."""
