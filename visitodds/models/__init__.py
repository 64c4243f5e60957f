"""Feature encoding and classifier training, validation, scoring and explainability."""
