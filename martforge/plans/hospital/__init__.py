"""Hospital warehouse: silver cleaning, patient snapshot history, gold dimensions and the stay fact,
stock alerts, bed occupancy and source rule checks."""
