"""fhirlake: a Spark-native warehouse for FHIR clinical records.

Flattens FHIR R4 bundle lines into patients, conditions, encounters and
observations tables, grades their quality, loads them into the Spark catalog
and answers clinical questions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
