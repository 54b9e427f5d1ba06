-- Ranks a customer's rows as candidates for their next version.
record_modified DESC, gender DESC, seniorcitizen DESC, partner DESC, dependents DESC
