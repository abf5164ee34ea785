"""Models that fit parameters from historical data in place of manual settings, with holdout predictions."""
