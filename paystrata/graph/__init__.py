"""Graph algorithms over transfers between accounts.

Each step is a join and an aggregation that supports partial aggregation, so no single task processes an account with
millions of neighbours. Iterations checkpoint their state to the shared scratch directory to tolerate executor loss.
"""
