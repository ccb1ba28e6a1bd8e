"""Models trained on posts: classification, regression, forecasting and clustering."""
