"""Machine learning jobs trained on the event log: scoring, forecasting, segmentation and recommendations."""
