"""ML jobs trained on usage history: churn, revenue loss, segments, forecasts and recommendations."""
