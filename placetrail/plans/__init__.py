"""End-to-end marts, store maintenance and job entry points."""
