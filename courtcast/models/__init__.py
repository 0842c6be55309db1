"""Win probability models: training, scoring, persistence, validation and explanation."""
