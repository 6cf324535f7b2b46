"""Reports that compare inventory with sales."""
