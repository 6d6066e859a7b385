"""Jobs that clean and audit the trial feed."""
