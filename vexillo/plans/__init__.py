"""The flag analyses, validation jobs, reports and model, as DataFrame-to-DataFrame functions."""
