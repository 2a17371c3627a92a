"""Follow-up analyses of report findings: low retention, underperforming sellers, late delivery."""
