"""pvfleet: solar-fleet analytics on Spark.

Raw inverter registers, cloud payloads and weather responses become typed
time-series tables; live power flow, minute series, daily and monthly energy,
peaks, tariffs and status are computed for every site at once as lazy
DataFrame plans.
"""

__version__ = "0.1.0"
