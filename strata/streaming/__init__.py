"""Structured Streaming versions of the sales cleaning, monthly totals and customer extract."""
