"""Models trained on viewing events: imputation, segmentation, recommendations and risk scoring."""
