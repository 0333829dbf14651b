"""teleflow: DataFrame operators and jobs for event data such as base-station
call logs, login events, text lines and message-queue records.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``df.transform``; the named jobs in :mod:`teleflow.plans` read tables from a
folder and return the job's result as a DataFrame.
"""

__version__ = "0.1.0"
