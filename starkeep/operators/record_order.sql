-- Ranks a customer's staged rows: latest first, then greatest in the other columns.
record_modified DESC, "count" DESC, country DESC, state DESC, city DESC, zip_code DESC,
latitude DESC, longitude DESC, gender DESC, seniorcitizen DESC, partner DESC, dependents DESC,
tenure DESC, phoneservice DESC, multiplelines DESC, internetservice DESC, onlinesecurity DESC,
onlinebackup DESC, deviceprotection DESC, techsupport DESC, streamingtv DESC, streamingmovies DESC,
contract DESC, paperlessbilling DESC, paymentmethod DESC, monthlycharges DESC, totalcharges DESC,
churn_label DESC, churn_value DESC, churn_score DESC, cltv DESC, churn_reason DESC
