"""Multi-step KPI reports: growth, shares, ranks, funnels and sender behaviour.

Plain window functions compute ranks and shares only after aggregating to periods and codes, so
partition size depends on the calendar and the code lists rather than on data volume.
Reports that order senders or payments use :mod:`girolake.operators.windows`.
"""
