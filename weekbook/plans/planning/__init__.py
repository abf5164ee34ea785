"""Generate plans and compare actuals with targets, planning parameters and the sale calendar."""
