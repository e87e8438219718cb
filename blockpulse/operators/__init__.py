"""DataFrame-to-DataFrame operators; each builds a plan from built-in expressions."""
