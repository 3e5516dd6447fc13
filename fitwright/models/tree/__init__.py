"""Two-class decision trees with exact Gini splits and cost-complexity pruning (Breiman 1984)."""
