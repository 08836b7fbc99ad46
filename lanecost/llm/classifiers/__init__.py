"""Linear models on hashed text features, trained on a bounded labelled sample and applied to the full corpus."""
