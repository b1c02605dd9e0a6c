"""ledgerlake: retail ELT and reporting jobs written as Spark DataFrame plans.

The package reads staged sales files, order change feeds, customers, payments,
JSON order documents, logs, weather payloads and job run events; cleans and
loads them incrementally; models them as a star schema; answers revenue,
product and customer questions; and checks the data against quality rules and
service levels.  Every job is a function that returns an unevaluated Spark
DataFrame, so Catalyst plans the whole job and only sinks and loaders act.
"""

__version__ = "0.1.0"
