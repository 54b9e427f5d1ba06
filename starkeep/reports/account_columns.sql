gender, seniorcitizen, partner, dependents, ${service_columns},
contract, paperlessbilling, paymentmethod
