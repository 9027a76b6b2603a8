"""Models built on the event log: clustering, recommendations, forecasting and automated account detection."""
