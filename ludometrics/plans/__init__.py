"""Multi-stage plans: the end-to-end catalog analysis, report publishing and conversion."""
