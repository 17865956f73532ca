"""Full warehouse builds."""
