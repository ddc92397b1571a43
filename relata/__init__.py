"""relata: relational reporting, data integrity and table upkeep on PySpark.

Every operator is a plain function from DataFrames to a DataFrame, planned by
Catalyst. ``relata.plans`` binds the operators to the HR, project and order
tables; ``relata.streaming`` runs the change-feed jobs continuously.
"""

__version__ = "0.1.0"
