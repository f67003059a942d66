"""Models trained on the logs: traffic forecasting, return prediction and user segmentation."""
