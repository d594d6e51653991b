"""End-to-end jobs. Each reads its input, updates a stored table or model, and reports the outcome."""
