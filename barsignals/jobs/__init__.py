"""End-to-end batch jobs that validate their input, quarantine invalid rows and write the results."""
