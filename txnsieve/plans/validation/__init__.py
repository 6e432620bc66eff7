"""Message validation results, rejection reasons and impact analysis of rule changes."""
