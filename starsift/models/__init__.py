"""Text features, rating and sentiment models, and their evaluation."""
