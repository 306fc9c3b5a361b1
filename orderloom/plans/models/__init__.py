"""Models trained on the tables for prediction, forecasting, segmentation and repair suggestions."""
