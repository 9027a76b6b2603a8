-- The control totals of an undisturbed run over the grown log.
SELECT * FROM {control_totals:grown_log}
