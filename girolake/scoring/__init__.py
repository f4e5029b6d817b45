"""Models that predict the probability of a payout failure or a payment dispute."""
