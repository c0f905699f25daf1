"""Multi-step plans: star assembly, the KPI report and the warehouse load."""
