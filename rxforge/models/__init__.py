"""Machine learning models for prescriber segmentation and demand forecasting."""
