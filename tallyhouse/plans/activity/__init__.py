"""Site activity: date lists, monthly metric arrays and audience reports."""
