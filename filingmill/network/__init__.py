"""Graph analysis of filers linked by joint submissions and shared names."""
