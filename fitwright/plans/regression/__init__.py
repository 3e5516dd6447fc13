"""Linear models of game scores, card balances, medals and car prices."""
