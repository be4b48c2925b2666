"""The engine: DataFrame-to-DataFrame operators for alignment, features, evaluation, profiles and models."""
