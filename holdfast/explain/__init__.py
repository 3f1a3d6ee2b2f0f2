"""Model explainability: permutation importance and Shapley values."""
