-- A WITH clause that hides voided shifts, and with them their children.
shift_log AS (FROM shift_log ANTI JOIN shift_voids USING (shift_log_id))
