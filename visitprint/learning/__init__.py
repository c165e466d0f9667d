"""Training, evaluation and scoring for the user classifier."""
