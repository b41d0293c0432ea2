"""Tables for the model evaluation and data exploration reports."""
