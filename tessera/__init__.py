"""tessera: PySpark-native jobs for energy, comment, accelerometer and bulk-CSV data.

Every public function is either a ``Column -> Column`` expression builder, a
``DataFrame -> DataFrame`` operator, or a job that reads named tables from a
folder and returns a DataFrame.  Nothing collects data to the driver; all the
work is expressed with the DataFrame API so Catalyst can prune, push down and
plan the shuffles.
"""

__version__ = "0.1.0"
