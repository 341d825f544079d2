SELECT *, raw_rows - valid_rows AS rejected_rows FROM file_verdicts
