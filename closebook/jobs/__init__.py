"""Restartable batch jobs that execute the plans and publish the results to the warehouse."""
