"""Feature encoding, and regression and classification models trained on the full dataset."""
