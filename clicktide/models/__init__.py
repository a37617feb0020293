"""Models trained on click behaviour: fraud scoring, segmentation and forecasting."""
