-- The rule inputs with the step at which each stage is dated.
SELECT * FROM stage_rule_inputs JOIN stage_order USING (stage_id)
