"""gateflow: vessel gate-crossing flow analytics on Spark.

Turns vessel position reports into crossing events at registered gates (straits and
other lines), tags each crossing with direction, laden state, commodity and a
capacity-based energy estimate, and aggregates daily flux per gate. Every job is a
DataFrame transformation; see the README for the list of jobs.
"""

__version__ = "0.1.0"
