"""Property graphs and algorithms on group co-membership graphs."""
