"""Ready-made jobs: functions of a session and a folder of source tables that return a DataFrame.

They wire sources to operators and outputs. Dates are arguments, which default to those of the export the jobs
were set up for. A job that publishes something writes it below ``output_dir``; without one it uses a scratch
folder that lasts as long as the application.
"""
