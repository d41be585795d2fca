"""Jobs that bind the input tables of a data folder to the operators, with reference SQL for their results."""
